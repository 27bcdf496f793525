"""Change data capture (CDC): decoding, publishing and auditing the change log and change topic."""
