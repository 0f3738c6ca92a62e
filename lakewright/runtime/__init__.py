"""What every job needs around its plans: a session, shared scratch space, small tables and threads."""
