"""Readers and writers for raw trip files, saved indexes, typed tables and the shared working directory."""
