"""Column expressions that use only Spark built-ins and are independent of the session time zone and ANSI mode.

Most take column names and return a ``Column``. Functions named ``*_sql``, and all those in ``csv_sql``, take and
return Spark SQL strings instead. They are applied to every column of wide tables, where parsing one expression
is much faster than building a tree of ``Column`` objects.
"""
