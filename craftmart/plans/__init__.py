"""The marketplace jobs: source checks, staging, warehouse load and the customer report."""
