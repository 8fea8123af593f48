import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tests.support import to_multiset, create_df
from tierforge.operators.cleansing import conform_schema, split_valid
from tierforge.operators.dedup import keep_latest
from tierforge.operators.masking import EMAIL_MASK, MaskingPolicy, apply_masking
from tierforge.operators.reconcile import run_sign_off_checks


def test_defaults_fill_nulls_and_missing_columns_without_hiding_cast_failures(spark):
    df = create_df(
        spark, "n string, other string", [(" 1 ", "a"), (None, "b"), ("one", "c")]
    )
    schema = StructType.fromDDL("n long, flag boolean")
    conformed_df = conform_schema(df, schema, {"n": lit(0), "flag": lit(True)})
    assert to_multiset(conformed_df) == to_multiset(
        [(1, "a", True, None), (0, "b", True, None), (None, "c", True, "n")]
    )


def test_each_row_is_either_valid_or_rejected_with_all_reasons(spark):
    df = create_df(spark, "n long", [(2,), (None,), (-2,), (-3,)])
    valid_df, rejected_df = split_valid(
        df, {"negative": col("n") < 0, "odd": col("n") % 2 != 0}
    )
    assert to_multiset(valid_df) == to_multiset([(2,), (None,)])
    assert to_multiset(rejected_df) == to_multiset(
        [(-2, "negative"), (-3, "negative,odd")]
    )


def test_keep_latest_preserves_nulls_in_latest_row(spark):
    versions = [(1, 1, "old"), (1, 2, None), (1, None, "x")]
    df = create_df(spark, "id long, at long, value string", versions)
    assert to_multiset(keep_latest(df, ["id"], ["at"])) == to_multiset([(1, 2, None)])


@pytest.mark.parametrize(
    ("role", "roles_exempt", "shown"),
    [
        ("ANALYST", False, "MASKED: ma****@example.org"),
        ("OTHER", False, "mara@example.org"),
        ("ANALYST", True, "mara@example.org"),
        ("OTHER", True, "MASKED: ma****@example.org"),
    ],
)
def test_applies_masking_by_role(spark, role, roles_exempt, shown):
    # The email address is synthetic test data.
    df = create_df(spark, "`e mail` string", [("mara@example.org",), (None,)])
    policy = MaskingPolicy("e mail", EMAIL_MASK, {"ANALYST"}, roles_exempt)
    assert to_multiset(apply_masking(df, [policy], role)) == to_multiset(
        [(shown,), (None,)]
    )


def test_masking_raises_on_unknown_column_to_prevent_leaks(spark):
    with pytest.raises(ValueError, match="mail"):
        apply_masking(
            spark.range(1), [MaskingPolicy("mail", EMAIL_MASK, {"ANALYST"})], "ANALYST"
        )


@pytest.mark.parametrize(("lost", "passed"), [(99, True), (100, False)])
def test_row_count_check_passes_only_below_tolerance(spark, lost, passed):
    report_df = run_sign_off_checks(spark.range(500), spark.range(lost, 500), ["id"])
    assert to_multiset(
        report_df.select("check_name", "differences", "passed", "signed_off")
    ) == to_multiset(
        [
            ("row_count", lost, passed, False),
            ("missing_in_new", lost, False, False),
            ("missing_in_legacy", 0, True, False),
        ]
    )
