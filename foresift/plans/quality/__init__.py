"""Data quality profiles of the raw inputs. Review these before relying on any analysis."""
