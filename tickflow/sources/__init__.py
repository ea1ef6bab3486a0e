"""Reading and writing: landing-area feeds, staging, stored tables, report, audit log."""
