"""Exceptions raised by the library."""


class ReconciliationError(RuntimeError):
    """Raised when counts or totals do not reconcile, so the output cannot be trusted."""


class IncompletePurgeError(RuntimeError):
    """Raised when tables are purged but unreferenced ``folders`` from earlier runs may still contain deleted rows."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            f"to finish the purge, delete these folders of earlier runs: {', '.join(folders)}"
        )
        self.folders = folders
