"""Models trained on activity text to help maintain issue codes and the topic dictionary."""
