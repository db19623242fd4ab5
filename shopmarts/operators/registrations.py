"""Recognise registrations of one person whose email differs by a typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.operators.components import connected_components


def similar_emails(emails: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect all emails one inserted, removed or replaced character apart.

    Emails with a replaced character are equal once the character at its place is
    removed; an email with one more character is equal to the other without it. So emails
    meet by such keys, and each is linked to one email per key instead of to all.
    """
    place = F.explode(F.sequence(F.lit(0), F.length("email"))).alias("place")
    without = F.concat(F.expr("substring(email, 1, place - 1)"), F.expr("substring(email, place + 1)"))
    # Place 0 stands for the email itself.
    spelled = emails.select("email", place).withColumn("key", F.when(F.col("place") == 0, F.col("email")).otherwise(without))
    replaced = spelled.where("place > 0")
    removed = spelled.select("email", F.lit(0).alias("place"), "key")
    holders = Window.partitionBy("key", "place")
    itself = F.max(F.when(F.col("key") == F.col("email"), F.col("email"))).over(holders)
    smallest = F.min("email").over(holders)
    met = replaced.unionByName(removed).withColumn("b", F.when(F.col("place") == 0, itself).otherwise(smallest))
    return met.where("b <> email").select(F.col("email").alias("a"), "b").distinct()


def merge_registrations(registrations: DataFrame) -> DataFrame:
    """``registration_id`` and ``person_id``, the smallest id among the registrations of one person.

    ``registrations`` has ``registration_id`` and ``email``. Two registrations are linked when
    their emails are equal or differ by one inserted, removed or replaced character, and one person
    has all that are linked, directly or through others. Without an email a registration stays alone.
    """
    emails = registrations.where("email IS NOT NULL").groupBy("email").agg(F.min("registration_id").alias("first"))
    linked = connected_components(similar_emails(emails)).withColumnRenamed("node", "email")
    groups = emails.join(linked, "email", "left").withColumn("component", F.coalesce("component", "email"))
    people = groups.groupBy("component").agg(F.min("first").alias("person_id"))
    person_of = groups.join(people, "component").select("email", "person_id")
    found = registrations.join(person_of, "email", "left")
    return found.select("registration_id", F.coalesce("person_id", "registration_id").alias("person_id"))
