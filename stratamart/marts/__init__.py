"""The sales mart and reports derived from orders."""
