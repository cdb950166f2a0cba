"""DataFrame-to-DataFrame steps: training, scoring, evaluation and audits."""
