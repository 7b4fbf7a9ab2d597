"""Statistical models. Spark aggregates the reports to sufficient statistics before fitting."""
