"""Data quality audits for suspect inputs and records that the build drops or does not expose."""
