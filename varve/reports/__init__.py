"""Report transformations that take DataFrames and return a DataFrame.

Arguments named ``orders``, ``items``, ``customers`` or ``products`` hold current rows, one per id,
as returned by ``Lake.current`` and ``Feed.current``. A ``log`` holds every row received.
"""
