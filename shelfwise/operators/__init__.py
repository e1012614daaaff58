"""DataFrame-in, DataFrame-out operators; every one covers all tenants at once."""
