"""Job settings read from the Spark session."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from ledgerline.operators.rules import RuleSet, load_rule_set
from ledgerline.sources import tables

log = logging.getLogger(__name__)

# Session setting that holds the pseudonymization key.
HMAC_KEY_SETTING = "spark.ledgerline.hmacKey"
# Key under which the bundled sample tables are pseudonymized; production
# jobs set HMAC_KEY_SETTING from a secret store.
SAMPLE_DATA_KEY = "test-key"
TOPIC_SETTING = "spark.ledgerline.topicArn"
DEFAULT_TOPIC = "arn:demo:topic:eu-central-1:000000000000:txn-events"
DEPLOYED_RULES = "deployed"


def hmac_key(spark: SparkSession) -> str:
    """The pseudonymization key; only a local session may go without one."""
    key = spark.conf.get(HMAC_KEY_SETTING, None)
    if not key:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{HMAC_KEY_SETTING} must hold the pseudonymization key")
        log.warning("%s is not set; using the sample-data key", HMAC_KEY_SETTING)
        return SAMPLE_DATA_KEY
    return key


def topic_arn(spark: SparkSession) -> str:
    return spark.conf.get(TOPIC_SETTING, None) or DEFAULT_TOPIC


def rule_set(spark: SparkSession, folder: str, name: str = DEPLOYED_RULES) -> RuleSet:
    return load_rule_set(tables.field_rules(spark, folder), name)
