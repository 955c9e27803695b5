"""Column expressions for cleaning and parsing dates, amounts, addresses and headers.

All use only built-in Spark functions and are independent of the time zone and ANSI mode.
"""
