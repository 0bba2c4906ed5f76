"""Reading and writing: fixed schemas, files, streams, stored tables and the service database."""
