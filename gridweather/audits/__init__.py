"""Audits that find quality issues in stored data and trace them to their source."""
