"""Load plans: jobs that build, validate and publish the bronze, silver and gold layers."""
