"""Create users from sign-up requests, deduplicated by email. Passwords are never stored in plaintext."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    length,
    lower,
    sha2,
    struct,
    substring_index,
    trim,
    when,
)

from roomnights.operators.keyed import anti_join_null_safe
from roomnights.schemas import Table
from roomnights.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MIN_PASSWORD_LENGTH = 8

# A local part, one '@' and a domain of at least two non-empty labels, with no whitespace.
_EMAIL_PATTERN = r"^[^@\s]++@[^@\s.]++(?:\.[^@\s.]++)++\z"

USERS = Table(
    "users",
    {
        "user_id": "string",
        "email": "string",
        "request_id": "bigint",
        "name": "string",
        "password_hash": "string",
    },
    required=("user_id", "email"),
    key=("email",),
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Hash each request's password and normalise its ``email``, which is set to null for invalid requests.

    Only the domain is lowercased, because the local part may be case-sensitive.
    """
    email = trim("email")
    is_valid = (
        col("name").isNotNull()
        & (length("password") >= MIN_PASSWORD_LENGTH)
        & email.rlike(_EMAIL_PATTERN)
    )
    normalised_email = concat_ws(
        "@", substring_index(email, "@", 1), lower(substring_index(email, "@", -1))
    )
    return requests.select(
        "request_id",
        "received_at",
        "name",
        when(is_valid, normalised_email).alias("email"),
        sha2("password", 256).alias("password_hash"),
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep the earliest valid request per email and count duplicates in ``n_refused``. Supports streaming input."""
    earliest = F.min(
        struct("received_at", "request_id", "name", "password_hash")
    ).alias("earliest")
    valid_requests = validate_requests(requests).filter(col("email").isNotNull())
    return (
        valid_requests.groupBy("email")
        .agg(earliest, (count("*") - 1).alias("n_refused"))
        .select(
            "email",
            "earliest.request_id",
            "earliest.name",
            "earliest.password_hash",
            "n_refused",
        )
    )


def register_users(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Create a user for each new email and return every request with its status: created, duplicate or invalid.

    The user id is a hash of the email, so it is deterministic across task and job retries.
    """
    existing_users = warehouse.read(USERS)
    candidates = deduplicate_requests(requests).withColumn(
        "user_id", sha2("email", 256)
    )
    (n_created,) = warehouse.publish(warehouse.insert_new(USERS, candidates))
    logger.info("Users created: %d", n_created)

    new_users = anti_join_null_safe(warehouse.read(USERS), existing_users, USERS.key)
    status = (
        when(isnull("email"), "invalid")
        .when(isnull("user_id"), "duplicate")
        .otherwise("created")
    )
    return (
        validate_requests(requests)
        .select("request_id", "name", "email")
        .join(
            new_users.select("request_id", "password_hash", "user_id"),
            "request_id",
            "left",
        )
        .select(
            "request_id",
            status.alias("status"),
            "name",
            "email",
            "password_hash",
            "user_id",
        )
    )
