"""File-based change data capture (CDC) driven by a dataset control table, and schema drift handling."""
