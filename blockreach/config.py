"""Defaults shared by the jobs.

The values are parameters of the operators; these are only the defaults the
jobs use when a caller passes nothing.
"""

# Walking radius in metres for catchments and counts.
RADIUS_M = 800.0

# Coordinate systems: the feature service delivers WGS84 degrees, every
# distance is measured in MAGNA-SIRGAS / Colombia Bogota zone metres.
WIRE_SRID = 4326
METRIC_SRID = 3116

# Layer names as the feature service and the indicator table use them.
BLOCK_LAYER = "manzanas"
STOP_LAYER = "sitp"
PARK_LAYER = "parques"
AMENITY_LAYERS = (STOP_LAYER, PARK_LAYER)

# Key column of the block layer and of the indicator table.
BLOCK_KEY = "mancodigo"

# Indicator table columns in file order.
INDICATOR_COLUMNS = (
    "mancodigo",
    "barrio",
    "estrato",
    "note",
    "sitp_count",
    "sitp_score",
    "parques_count",
    "parques_score",
)
CARRIED_COLUMNS = ("barrio", "estrato", "note")

# Public object storage for listing images.
STORAGE_BASE = "https://media.example.test/"
IMAGE_BUCKET = "listing-images"

# Browse and ranking limits of the web service.
BROWSE_LIMIT_DEFAULT = 200
BROWSE_LIMIT_MAX = 5000
TOP_N_DEFAULT = 10
TOP_N_MAX = 100
FEED_LIMIT_DEFAULT = 20
