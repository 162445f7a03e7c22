"""DataFrame -> DataFrame building blocks of the star build and its audits."""
