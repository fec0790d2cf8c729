"""Tests that generated code for parsing and cleaning pages can be JIT-compiled, even with Spark's default config."""

from rentledger.plans.queries import collect_all_sites
from rentledger.session import overridden
from tests.scaling.plans import settings_of_page_reads

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_huge_method_limit_is_lowered_for_jit_and_restored(spark, odd_tables, output):
    with overridden(spark, {HUGE_METHOD_LIMIT_KEY: "65535"}), settings_of_page_reads(
        HUGE_METHOD_LIMIT_KEY
    ) as limits:
        collect_all_sites(spark, odd_tables, output)
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "65535"
    assert set(limits) == {"8000"}
