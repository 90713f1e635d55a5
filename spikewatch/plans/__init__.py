"""Named reports and jobs over a folder of tables. Each function takes the session and the
folder (plus optional parameters) and returns a DataFrame; the ``*_SQL`` constants beside
some of them state the same result in plain SQL over the same tables, for testing."""
