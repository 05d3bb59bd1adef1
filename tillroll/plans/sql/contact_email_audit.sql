-- Contacts whose e-mail has the accepted shape, with an optional final newline.
SELECT user_id, email,
       coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?'), false) AS valid
FROM contacts
