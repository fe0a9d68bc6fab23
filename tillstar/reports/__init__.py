"""Star schema reports. Each takes a ``Star``, which may be filtered or backed by a database.

In all reports, strings are compared exactly, nulls form their own group, money is summed as decimals, and
rounded ratios have two decimal places with ties rounded away from zero.
"""
