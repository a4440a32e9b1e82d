"""Jobs that read a site's stored tables, run operators over them and commit the result."""
