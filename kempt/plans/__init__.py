"""The product-listing and job-posting transforms, their reports and whole batch jobs."""
