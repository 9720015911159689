"""Business rules for the daily job, implemented as DataFrame transformations."""
