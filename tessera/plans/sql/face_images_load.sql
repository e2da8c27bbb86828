-- Valid photos with their path and size.
SELECT photo_id, subject, regexp_replace(image.origin, '^file:', '') AS path,
       image.height AS height, image.width AS width, image.nChannels AS channels
FROM face_photos
WHERE image.height > 0 AND image.width > 0 AND image.nChannels IN (1, 3, 4)
  AND octet_length(image.data) = image.height * image.width * image.nChannels
