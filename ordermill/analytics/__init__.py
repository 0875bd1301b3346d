"""Data quality and revenue analytics beyond the seven standard report artifacts."""
