"""Profile flat sales extracts, normalize them into four tables and keep those tables up to date."""
