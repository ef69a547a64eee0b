"""MLlib models of the business that managers generate and of their work patterns."""
