"""Sources: the table feed, posted JSON records and uploaded workbooks."""
