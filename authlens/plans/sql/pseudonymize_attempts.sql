-- Request id and SHA-256 of the e-mail as given (null as the empty string).
SELECT id, sha256(coalesce(email, '')) AS user_hash FROM login_attempts
