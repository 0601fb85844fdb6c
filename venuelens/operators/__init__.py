"""DataFrame-to-DataFrame operators: preparation, scorecard, audits, features, models, segments."""
