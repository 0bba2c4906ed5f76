"""Business constants of the email service: status codes, precedence, limits and wire formats."""

from datetime import timedelta

# Status ids, shared by the outbound queue and the event log.
DELIVERED = 4
DELAYED = 5
COMPLAINED = 6
BOUNCED = 7
CLICKED = 8
OPENED = 9

# Event precedence for an email's status: the lowest value wins, and unlisted statuses are ignored.
PRIORITIES = {
    COMPLAINED: 1,
    BOUNCED: 1,
    CLICKED: 2,
    OPENED: 3,
    DELIVERED: 4,
    DELAYED: 5,
}

# Status groups. Reconciliation updates emails in an open status and skips those in a final one.
OPEN_STATUSES = [2, 3, DELIVERED, DELAYED, 10, 11]
FINAL_STATUSES = [COMPLAINED, BOUNCED, CLICKED, OPENED]
OUTCOME_STATUSES = [DELIVERED, *FINAL_STATUSES]
ENGAGED_STATUSES = [CLICKED, OPENED]

# Reconciliation lookback window, and the row limits of a bounded run.
LOOKBACK_MONTHS = 6
CANDIDATE_LIMIT = 10_000
UPDATE_LIMIT = 3_000

# Reactivation campaign: email category and bonus window length.
CAMPAIGN_CATEGORY = 43
BONUS_LENGTH = timedelta(days=7)

# Provider webhooks: signature header prefixes in order of preference, and clock skew tolerance.
SIGNATURE_HEADER_PREFIXES = ["svix-", "webhook-"]
SIGNATURE_TOLERANCE_SECONDS = 300
EVENT_TYPE_PREFIX = "email."

# JSON keys of the message passed from the intake job to the ingest job.
EMAIL_ID_KEY = "resendEmailId"
EVENT_TIME_KEY = "webhookReceivedAt"
EVENT_TYPE_KEY = "eventType"

# Unsubscribe requests: location and format of the message id (a UUID of version 1 to 5).
MESSAGE_ID_KEY = "messageId"
UNSUBSCRIBE_PATH = "/unsubscribe/"
MESSAGE_ID_PATTERN = (
    "[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)

# HTTP status code for each outcome.
WEBHOOK_STATUS_CODES = {
    "accepted": 200,
    "invalid_signature": 403,
    "unusable_payload": 500,
}
BATCH_STATUS_CODES = {
    "inserted": 200,
    "empty": 200,
    "no_valid_events": 200,
    "rolled_back": 500,
}
UNSUBSCRIBE_STATUS_CODES = {
    "unsubscribed": 200,
    "missing_id": 400,
    "invalid_id": 400,
    "not_found": 404,
    "already_unsubscribed": 409,
    "bad_body": 500,
}
