"""Push notifications: click prediction, retention and recommendations."""
