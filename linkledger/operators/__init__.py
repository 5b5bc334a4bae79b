"""Pure DataFrame-to-DataFrame steps of the billing-link jobs."""
