"""The full load pipeline: raw, bronze, silver and gold layers, plus the serving views."""
