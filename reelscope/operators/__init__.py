"""DataFrame -> DataFrame operators over the snapshot table and its derivations."""
