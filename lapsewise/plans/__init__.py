"""Jobs that read and write stored tables, and the study pipeline that runs them in order."""
