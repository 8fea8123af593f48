"""Role-based column masking. Masks are SQL expressions, so policies work on views and DataFrames.

Masking only changes what a view exposes. The catalog must restrict access to the underlying table.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierforge.sources.catalog import quote_identifier

# Keeps the first two characters and the domain: "MASKED: jo****@example.com".
EMAIL_MASK = (
    "concat('MASKED: ', left({column}, 2), '****@', split_part({column}, '@', 2))"
)


@dataclass(frozen=True)
class MaskingPolicy:
    """Masks ``column`` for ``roles``, or for all other roles if ``roles_exempt`` is set."""

    column: str
    mask: str
    roles: Collection[str]
    roles_exempt: bool = False

    def applies_to(self, role: str) -> bool:
        """Return whether the column is masked for ``role``."""
        return (role in self.roles) != self.roles_exempt


def build_masked_select_list(
    columns: Sequence[str], policies: Sequence[MaskingPolicy], role: str
) -> list[str]:
    """Build SQL select expressions for ``columns``, applying the masks for ``role``."""
    select_exprs = {name: quote_identifier(name) for name in columns}
    for policy in policies:
        if policy.column not in select_exprs:
            raise ValueError(f"There is no column {policy.column} to mask.")
        if policy.applies_to(role):
            select_exprs[policy.column] = policy.mask.format(
                column=select_exprs[policy.column]
            )
    return [
        f"{expr} AS {quote_identifier(name)}" for name, expr in select_exprs.items()
    ]


def apply_masking(
    df: DataFrame, policies: Sequence[MaskingPolicy], role: str
) -> DataFrame:
    """Apply the masking policies for ``role`` to ``df``."""
    return df.selectExpr(*build_masked_select_list(df.columns, policies, role))
