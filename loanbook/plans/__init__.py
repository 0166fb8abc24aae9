"""Named jobs over a folder of book tables.

Each job takes (spark, book_dir) and returns a lazy DataFrame with the columns
documented on the function. Jobs that define their result exactly also carry
an equivalent SQL text (a module constant ending in `_SQL`) over the raw tables
as views, used by the tests as an independent statement of the rule.
"""
