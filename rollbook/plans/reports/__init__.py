"""User demographics and audience reports."""
