"""The order fact table: surrogate key lookups, reloads and repairs."""
