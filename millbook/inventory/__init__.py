"""The inventory interface: legacy stock movements are mapped, validated and posted to the host's outbox."""
