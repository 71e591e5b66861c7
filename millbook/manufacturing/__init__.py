"""Manufacturing: operations and their resources, batch yields and variances, and absorbed costs."""
