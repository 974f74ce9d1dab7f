"""Operational reports on admissions, beds, labs, the pharmacy and patients."""
