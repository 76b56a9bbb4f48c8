"""stratum: contract-driven raw-to-typed-to-mart data pipelines on Spark."""
