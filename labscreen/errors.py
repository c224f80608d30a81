"""Exception types that callers may want to handle separately."""


class MissingColumnError(ValueError):
    """A DataFrame is missing a column that is resolved by name."""


class RejectedCellError(ValueError):
    """A strict load encountered a cell that cannot be parsed."""


class RejectedWorkbookError(ValueError):
    """A strict load encountered a workbook that cannot be loaded in full."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the same table or export concurrently."""


class NotConvergedError(RuntimeError):
    """A model did not converge within the maximum number of iterations."""
