"""Declared schema of the store: keys, required columns, text limits, references.

These declarations drive the data-quality checks and the CSV loaders. Nothing
here is enforced by the storage; the checks report what the rows break.
"""

from __future__ import annotations

# Tables of the store in the order they are loaded.
STORE_TABLES = [
    "artist", "genre", "media_type", "playlist", "employee", "store_customer",
    "album", "track", "playlist_track", "invoice", "invoice_line",
]

# Declared primary keys.
PRIMARY_KEYS = {
    "artist": ["artist_id"],
    "genre": ["genre_id"],
    "media_type": ["media_type_id"],
    "playlist": ["playlist_id"],
    "employee": ["employee_id"],
    "store_customer": ["customer_id"],
    "album": ["album_id"],
    "track": ["track_id"],
    "playlist_track": ["playlist_id", "track_id"],
    "invoice": ["invoice_id"],
    "invoice_line": ["invoice_line_id"],
}

# Required (NOT NULL) columns, key columns included.
REQUIRED_COLUMNS = {
    "artist": ["artist_id", "name"],
    "genre": ["genre_id"],
    "media_type": ["media_type_id", "name"],
    "playlist": ["playlist_id"],
    "employee": ["employee_id", "last_name", "first_name"],
    "store_customer": ["customer_id", "first_name", "last_name", "email"],
    "album": ["album_id", "title", "artist_id"],
    "track": ["track_id", "name", "album_id", "media_type_id", "genre_id",
              "composer", "milliseconds", "bytes", "unit_price"],
    "playlist_track": ["playlist_id", "track_id"],
    "invoice": ["invoice_id", "customer_id", "invoice_date"],
    "invoice_line": ["invoice_line_id", "invoice_id", "track_id", "unit_price",
                     "quantity"],
}

# Text limits in Unicode characters.
_PERSON_LIMITS = {"address": 70, "city": 40, "state": 40, "country": 40,
                  "postal_code": 10, "phone": 24, "fax": 24, "email": 60}
TEXT_LIMITS = {
    "artist": {"name": 120},
    "genre": {"name": 120},
    "media_type": {"name": 120},
    "playlist": {"name": 120},
    "album": {"title": 160},
    "track": {"name": 200, "composer": 220},
    "employee": {"last_name": 20, "first_name": 20, "title": 30, **_PERSON_LIMITS},
    "store_customer": {"first_name": 40, "last_name": 20, "company": 80,
                       **_PERSON_LIMITS},
    "invoice": {"billing_address": 70, "billing_city": 40, "billing_state": 40,
                "billing_country": 40, "billing_postal_code": 10},
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("album", "artist_id", "artist", "artist_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "media_type_id", "media_type", "media_type_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("playlist_track", "playlist_id", "playlist", "playlist_id"),
    ("playlist_track", "track_id", "track", "track_id"),
    ("employee", "reports_to", "employee", "employee_id"),
    ("store_customer", "support_rep_id", "employee", "employee_id"),
    ("invoice", "customer_id", "store_customer", "customer_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
]

# Column layout of the landed CSV files, in field order, with Spark types.
TRACK_FILE_COLUMNS = [
    ("track_id", "bigint"), ("name", "string"), ("album_id", "bigint"),
    ("media_type_id", "bigint"), ("genre_id", "bigint"), ("composer", "string"),
    ("milliseconds", "bigint"), ("bytes", "bigint"), ("unit_price", "decimal(10,2)"),
]
EMPLOYEE_FILE_COLUMNS = [
    ("employee_id", "bigint"), ("last_name", "string"), ("first_name", "string"),
    ("title", "string"), ("reports_to", "bigint"), ("birth_date", "timestamp_ntz"),
    ("hire_date", "timestamp_ntz"), ("address", "string"), ("city", "string"),
    ("state", "string"), ("country", "string"), ("postal_code", "string"),
    ("phone", "string"), ("fax", "string"), ("email", "string"),
]

# Column layout of every store table, in the field order of its CSV file.
TABLE_COLUMNS = {
    "artist": [("artist_id", "bigint"), ("name", "string")],
    "genre": [("genre_id", "bigint"), ("name", "string")],
    "media_type": [("media_type_id", "bigint"), ("name", "string")],
    "playlist": [("playlist_id", "bigint"), ("name", "string")],
    "employee": EMPLOYEE_FILE_COLUMNS,
    "store_customer": [
        ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
        ("company", "string"), ("address", "string"), ("city", "string"), ("state", "string"),
        ("country", "string"), ("postal_code", "string"), ("phone", "string"), ("fax", "string"),
        ("email", "string"), ("support_rep_id", "bigint")],
    "album": [("album_id", "bigint"), ("title", "string"), ("artist_id", "bigint")],
    "track": TRACK_FILE_COLUMNS,
    "playlist_track": [("playlist_id", "bigint"), ("track_id", "bigint")],
    "invoice": [
        ("invoice_id", "bigint"), ("customer_id", "bigint"), ("invoice_date", "timestamp_ntz"),
        ("billing_address", "string"), ("billing_city", "string"), ("billing_state", "string"),
        ("billing_country", "string"), ("billing_postal_code", "string"), ("total", "decimal(10,2)")],
    "invoice_line": [
        ("invoice_line_id", "bigint"), ("invoice_id", "bigint"), ("track_id", "bigint"),
        ("unit_price", "decimal(10,2)"), ("quantity", "bigint")],
}

# Names of the CSV files, as the store delivers them.
CSV_FILES = {
    "artist": "Artist.csv", "genre": "Genre.csv", "media_type": "MediaType.csv",
    "playlist": "Playlist.csv", "employee": "Employee.csv", "store_customer": "Customer.csv",
    "album": "Album.csv", "track": "Track.csv", "playlist_track": "PlaylistTrack.csv",
    "invoice": "Invoice.csv", "invoice_line": "Invoiceline.csv",
}
