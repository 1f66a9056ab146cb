"""Pipeline stages that transform an export into the party master."""
