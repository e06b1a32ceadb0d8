"""Machine learning models trained on CRM data."""
