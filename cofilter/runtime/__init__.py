"""What every job needs from its cluster: a session, files and shared scratch space."""
