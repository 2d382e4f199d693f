"""Jobs: whole-table plans over a warehouse folder, one function per job."""
