"""Models fitted on the feature and training tables."""


class NotConvergedError(RuntimeError):
    """A fit reached its iteration limit without converging. No partial model is returned."""
