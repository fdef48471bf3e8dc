"""DataFrame-in / DataFrame-out analytics operators.

Operators take explicit column names (the roles) and never collect fact,
customer or product rows to the driver.  Time-series operators take ``keys``:
an empty tuple gives one series, a key column gives one series per key value.
"""
