"""Reports on webhook payload fields dropped at ingestion: recipients, bounce types and links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.functions.columns import all_not_null, evaluate_once, sum_or_zero
from mailtrail.functions.signing import SigningKey
from mailtrail.functions.strict_json import Json
from mailtrail.operators.engagement import filter_sent_emails, with_recipients
from mailtrail.operators.webhooks import DATA, filter_accepted_webhooks
from mailtrail.scale.components import find_connected_components
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import materialize


def domain_deliverability(deliveries: DataFrame, key: SigningKey) -> DataFrame:
    """Compute delivery, delay, bounce and complaint metrics by the first recipient's domain."""
    recipient = F.col("recipient")
    webhooks = evaluate_once(
        filter_accepted_webhooks(deliveries, key),
        email_id=DATA["email_id"].string,
        recipient=DATA["to"][0].string,
    ).withColumn("domain", F.lower(F.trim(F.substring_index(recipient, "@", -1))))
    event_type = F.col("event_type")
    event_flags = {
        "delivered": event_type == "delivered",
        "delayed": event_type == "delivery_delayed",
        "bounced": event_type == "bounced",
        "hard_bounced": (event_type == "bounced")
        & (DATA["bounce"]["type"].text == "Permanent"),
        "complained": event_type == "complained",
    }
    is_valid = (
        (F.col("email_id") != "") & recipient.contains("@") & (F.col("domain") != "")
    )
    return (
        webhooks.filter(is_valid)
        .groupBy("domain", "email_id")
        .agg(*(F.bool_or(flag).alias(name) for name, flag in event_flags.items()))
        .groupBy("domain")
        .agg(
            F.count("*").alias("emails"),
            *(F.count_if(name).alias(name) for name in event_flags)
        )
        .withColumn("bounce_rate", F.col("bounced") / F.col("emails"))
    )


def get_top_clicked_links(
    deliveries: DataFrame, key: SigningKey, queue: DataFrame, top: int = 10
) -> DataFrame:
    """Return the most clicked links per email category, with query and fragment stripped."""
    clicks = evaluate_once(
        filter_accepted_webhooks(deliveries, key).filter(
            F.col("event_type") == "clicked"
        ),
        provider_email_id=DATA["email_id"].string,
        link=F.regexp_extract(DATA["click"]["link"].string, "[^?#]*", 0),
    )
    per_email = (
        clicks.filter(F.col("link") != "")
        .select("provider_email_id", "link", "event_time_text")
        .distinct()
        .groupBy("provider_email_id", "link")
        .agg(F.count("*").alias("clicks"))
    )
    categories = filter_sent_emails(queue, "category_id").select(
        "provider_email_id", "category_id"
    )
    per_link = (
        join_skewed(per_email, categories.distinct(), "provider_email_id")
        .groupBy("category_id", "link")
        .agg(F.count("*").alias("emails"), F.sum("clicks").alias("clicks"))
    )
    # Spark applies the limit in every task before the shuffle, so large categories cause no skew.
    rank_window = Window.partitionBy("category_id").orderBy(
        F.desc("emails"), F.desc("clicks"), "link"
    )
    position = F.row_number().over(rank_window).alias("position")
    ranked = per_link.select("category_id", position, "link", "emails", "clicks")
    return ranked.filter(F.col("position") <= top)


def find_linked_accounts(
    deliveries: DataFrame, key: SigningKey, queue: DataFrame
) -> DataFrame:
    """Group accounts transitively linked by shared recipient addresses, as likely duplicates.

    Each email's users are linked to their minimum user id (`holder`), and each address's holders
    to the minimum among them. This gives the same connected components as linking every pair.
    """
    email_key = "provider_email_id"
    addresses = materialize(
        _extract_recipient_addresses(deliveries, key), "email-addresses"
    )
    recipients = materialize(
        with_recipients(addresses.select(email_key).distinct(), queue), "recipients"
    )
    min_user_per_email = recipients.groupBy(email_key).agg(
        F.min("user_id").alias("holder")
    )
    address_users = (
        join_skewed(addresses, min_user_per_email, email_key)
        .select("address", "holder")
        .distinct()
    )
    min_user_per_address = address_users.groupBy("address").agg(
        F.min("holder").alias("user_id")
    )
    email_edges = join_skewed(recipients, min_user_per_email, email_key).select(
        "user_id", "holder"
    )
    address_edges = join_skewed(address_users, min_user_per_address, "address").select(
        "user_id", "holder"
    )
    components = find_connected_components(
        email_edges.union(address_edges), "user_id", "holder"
    )

    users = (
        queue.filter(all_not_null("user_id"))
        .select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", F.coalesce("root", "user_id").alias("group_id"))
    )
    groups = (
        users.join(min_user_per_address.groupBy("user_id").count(), "user_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_users"),
            sum_or_zero("count").alias("group_addresses"),
        )
    )
    return join_skewed(users, groups, "group_id").select("user_id", *groups.columns)


def _extract_recipient_addresses(deliveries: DataFrame, key: SigningKey) -> DataFrame:
    """Return each email's distinct recipient addresses, trimmed and lowercased."""
    recipients = filter_accepted_webhooks(deliveries, key).select(
        DATA["email_id"].string.alias("provider_email_id"),
        F.explode(DATA["to"].elements).alias("to"),
    )
    addresses = evaluate_once(
        recipients, address=F.lower(F.trim(Json("to").string))
    ).drop("to")
    return addresses.filter(F.col("address").contains("@")).distinct()
