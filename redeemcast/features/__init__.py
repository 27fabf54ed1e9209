"""Feature engineering for coupon receipts.

`history`, `window` and `middle` define the features, `catalogue` lists them in model input order,
`builder` computes any subset of them, and `matrix` assembles the feature matrix.
"""
