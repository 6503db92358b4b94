"""Actionable, user-facing errors raised by the jobs."""

from collections.abc import Iterable


class YearTwoError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class MissingInputError(YearTwoError):
    """Raised when tables or result files required by a job are missing."""

    def __init__(
        self,
        missing: Iterable[str],
        folder: str,
        run_first: str | None = None,
        advice: str = "",
    ):
        self.missing = sorted(missing)
        self.run_first = run_first
        advice = f"Run the '{run_first}' stage first." if run_first else advice
        super().__init__(
            f"Missing from {folder}: {', '.join(self.missing)}. {advice}".strip()
        )


class LexiconError(YearTwoError):
    """Raised when a lexicon has a duplicate token or a missing token, kind or weight."""


class ColumnError(YearTwoError):
    """Raised when a table is missing a required column or contains a forbidden one."""


class RejectedLoadError(YearTwoError):
    """Raised on malformed data, key violations, missing required values or excessive data loss; nothing is loaded."""
