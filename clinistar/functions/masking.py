"""Column masks applied when publishing data to a role."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADMIN_ROLES = ("admin_role",)
PATIENT_ID_TOKEN = "MASKED"
SSN_TOKEN = "XXX-XX-XXXX"


def is_privileged(role: str | None, allowed=ADMIN_ROLES) -> bool:
    """Whether ``role`` sees real values: equal to an allowed role ignoring
    case and surrounding white space."""
    if role is None:
        return False
    wanted = role.strip().lower()
    return any(wanted == a.strip().lower() for a in allowed)


def mask(c, role: str | None, token: str, allowed=ADMIN_ROLES) -> Column:
    """The column for a privileged role, else the constant token (also where
    the value is NULL). The role is a parameter, so Catalyst folds the test."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.lit(is_privileged(role, allowed)), c).otherwise(F.lit(token))
