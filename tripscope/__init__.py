"""Travel diagnostics on Spark: conform flight histories and loyalty ledgers,
measure airline concentration, booking lead time, route repetition and
uncredited miles per traveler, fire insight rules, render reports and answer
keyword questions, all as distributed DataFrame jobs."""

from tripscope.rules import Rules

__all__ = ["Rules"]
