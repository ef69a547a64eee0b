"""Generic DataFrame operators. They contain no campaign logic and are designed to handle skewed keys."""
