from collections.abc import Iterator

import hypothesis
import pytest

from gridledger.llm.byte_bpe import ByteBpe
from gridledger.llm.queries import default_tokenizer
from gridledger.llm.tables import BROADCAST_LIMIT_SETTING
from gridledger.streaming.runner import session_settings

# Disable timing checks: example run times are unreliable alongside a busy JVM.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return default_tokenizer()


@pytest.fixture
def nothing_broadcast(spark) -> Iterator[None]:
    """Disable broadcast joins so small tables use the same join strategies as large ones."""
    settings = {BROADCAST_LIMIT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    with session_settings(spark, settings):
        yield
