"""Domain constants: time zone, intervals, statuses and keywords."""

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Time zone for status board timestamps and for day boundaries in reports.
TIME_ZONE = "America/New_York"

# The feeds are polled every 90 seconds and published every five hours.
POLL_SECONDS = 90
PUBLISH_SECONDS = 5 * HOUR

# Approximate micro-batch size when consuming a topic backlog.
BATCH_BYTES = 4 * 1024**3

# Target bytes of message text per task when the decoded messages will be cached.
TASK_TEXT_BYTES = 64 * 1024**2

# Target compressed partition size for rows that are cached or sorted after a shuffle.
TASK_SHUFFLE_BYTES = 8 * 1024**2

# Width of the time bucket used to join statuses to weather observations.
WEATHER_BUCKET_SECONDS = 120

# A longer gap between polls counts as an outage, so the polls are not treated as consecutive.
MAX_GAP_SECONDS = 600

# Status values, exactly as the status board publishes them.
GOOD_SERVICE = "GOOD SERVICE"
PLANNED_WORK = "PLANNED WORK"
DELAYS = "DELAYS"
SERVICE_CHANGE = "SERVICE CHANGE"

# Statuses whose text does not describe a disruption.
QUIET_STATUSES = (GOOD_SERVICE, PLANNED_WORK)

# Maps each cause flag to the keyword that sets it when found in a notice.
CAUSE_KEYWORDS = {
    "signal_problem": "signal",
    "nypd_related": "nypd",
    "sick_passenger": "sick",
}

# Keyword that classifies a weather summary as rain. Drizzle does not count.
RAIN_KEYWORD = "rain"

# Maps each charted measure to its source weather column, which is multiplied by 100.
SCALED_MEASURES = {
    "precip_proba_scaled": "precip_probability",
    "precip_inten_scaled": "precip_intensity",
    "humidity_scaled": "humidity",
}

# The (feed, route) pairs that the realtime collector stores by default.
COLLECTED_ROUTES = (("irt", "1"), ("ace", "A"))

# Weekday rush hours, in local time.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)
