"""Normalisation of codes and the operator alert text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routewatch.config import RISK_LEVELS


def normalise_channel(raw: Column) -> Column:
    """Trim blanks and upper-case a channel code."""
    return F.upper(F.trim(raw))


def normalise_risk(raw: Column) -> Column:
    """High, Medium or Low whatever the case and padding; null for anything else."""
    key = F.lower(F.trim(raw))
    out = F.lit(None).cast("string")
    for level in reversed(RISK_LEVELS):
        out = F.when(key == F.lit(level.lower()), F.lit(level)).otherwise(out)
    return out


def severity(risk: Column) -> Column:
    """High 0, Medium 1, Low 2; null for other values."""
    out = F.lit(None).cast("int")
    for rank, level in reversed(list(enumerate(RISK_LEVELS))):
        out = F.when(risk == F.lit(level), F.lit(rank)).otherwise(out)
    return out


def alert_message(channel: Column, route: Column, provider: Column, window: Column,
                  reason: Column, action: Column, risk: str = "High") -> Column:
    """One line for an operator; null fields print as empty text."""
    def txt(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    return F.format_string(
        "Channel: %s | Route: %s | Provider: %s | Time Window: %s | Risk: "
        + risk + " | Reason: %s | Action: %s",
        txt(channel), txt(route), txt(provider), txt(window), txt(reason), txt(action),
    )
